SELECT
  coalesce(lastname, '') AS last_name,
  coalesce(firstname, '') AS first_name,
  coalesce(user_id, '') AS user_id,
  coalesce(email, '') AS email
FROM lms_users

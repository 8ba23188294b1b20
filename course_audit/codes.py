"""Constants that the LMS stores in its tables. They are the same at every site."""

YES = "Y"

# Enrolment roles.
INSTRUCTOR = "P"
STUDENT = "S"

# Content handlers (content item types). The last is a LIKE pattern that matches every assessment type.
DOCUMENT_HANDLER = "resource/x-bb-document"
FILE_HANDLER = "resource/x-bb-file"
ASSESSMENT_HANDLERS = "resource/x-bb-asmt-%-link"

# The item link type whose key references an assessment.
ASSESSMENT_LINK = "COURSE_ASSESSMENT"

# File store: the MIME type of deleted files, and the root paths of course content and student uploads.
TRASH = "trash"
CONTENT_ROOT = "/courses"
UPLOAD_ROOT = "/internal/courses"

# URL components: the site URL placeholder, the tool root, the file store mount point, and the file id prefix.
SITE_PLACEHOLDER = "@X@EmbeddedFile.requestUrlStub@X@"
TOOL_ROOT = "/webapps"
STORE_MOUNT = "bbcswebdav"
FILE_ID_MARKER = "xid"

"""Links in HTML content: hard link detection, rule tuning and link target resolution."""

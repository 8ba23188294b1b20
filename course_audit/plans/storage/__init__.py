"""File store audits: oversized media, storage usage, reclaimable space and integrity checks."""

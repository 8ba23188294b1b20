"""Course audits: id parsing, membership, organizational units and activity."""

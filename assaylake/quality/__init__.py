"""Read-only data quality audits for deliveries and the stored study."""

"""Data quality audits for the deliveries, the lake and the published history."""

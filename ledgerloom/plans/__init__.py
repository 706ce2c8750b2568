"""Bronze and silver table builders, the lazy lake and the reports."""

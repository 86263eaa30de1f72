"""End-to-end batch jobs: read a raw feed, compute reports, write folders, return a summary."""

"""End-to-end jobs: raw files to bronze, published results and ledgers."""

"""End-to-end jobs that compose operators to turn inputs into published output folders."""

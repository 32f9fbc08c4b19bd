"""Table transforms (silver, gold) and the jobs and reports built on them."""

"""End-to-end reports and studies composed from the operators, and the jobs that run them on a table folder."""

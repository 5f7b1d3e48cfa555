"""Column expressions shared by the jobs, and the HTML element parser."""

"""Jobs that read input tables from a folder and run the operators end to end."""

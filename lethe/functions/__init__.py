"""Native column expressions shared by the operators: paths, times, partition names."""

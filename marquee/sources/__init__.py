"""Table readers, file areas, incremental pulls and exports."""

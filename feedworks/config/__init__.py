"""Load configuration: the control table and the mapping documents."""

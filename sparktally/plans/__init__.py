"""Jobs: operators bound to inputs and outputs, and the command-line entry point."""

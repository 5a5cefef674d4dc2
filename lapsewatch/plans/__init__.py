"""Jobs that chain operators and write their results to a warehouse. All jobs are safe to rerun."""

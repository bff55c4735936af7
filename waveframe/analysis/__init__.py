"""Reports and metrics for signals, annotations and beats."""

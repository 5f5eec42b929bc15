"""Plans that compose the operators: run requests, end-to-end runs and the mart build."""

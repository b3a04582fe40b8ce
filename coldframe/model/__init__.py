"""The immutable classifier model and the numerical routines that tasks run on each partition."""

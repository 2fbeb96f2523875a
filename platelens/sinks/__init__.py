"""Data sinks. Each write is staged in a new directory and then committed; nothing is deleted."""

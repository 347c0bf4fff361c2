"""Data profiling of cleaned incidents for the overview charts."""

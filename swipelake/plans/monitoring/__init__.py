"""Topic and pipeline health monitoring: offsets, load and lateness."""

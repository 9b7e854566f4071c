"""Jobs that rebuild, repair and clean up stored layers."""

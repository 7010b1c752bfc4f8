"""Graph tables maintained incrementally from at-least-once streams."""

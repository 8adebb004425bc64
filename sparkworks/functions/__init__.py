"""Column expressions (parsing, time of day, text, messages, image headers)
and the small per-row helpers the image jobs run inside Python tasks."""

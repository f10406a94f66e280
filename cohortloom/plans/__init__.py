"""End-to-end jobs. Each takes its inputs and an output folder, and can be rerun against the same folder."""

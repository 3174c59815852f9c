"""Structured Streaming jobs. Each maintains a result table under ``out_dir`` and resumes from that directory."""

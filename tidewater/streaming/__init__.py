"""Live forms of the jobs on Structured Streaming: sources, sinks and runners."""

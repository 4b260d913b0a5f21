"""Load jobs that read a source, apply its transform and write to the warehouse."""

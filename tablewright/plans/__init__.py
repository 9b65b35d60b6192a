"""End-to-end jobs, from inputs to published tables and an audit trail. Each can be rerun after an interruption."""

"""Case-level plans: stored stages, the full build, incremental refresh, exports."""

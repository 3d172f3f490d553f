"""Inputs and outputs: case tables, the evidence manifest, stablecoins, CSV exports, sinks."""

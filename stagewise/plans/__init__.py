"""Multi-step jobs composed from operators: loads, exports and workflows."""

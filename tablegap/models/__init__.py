"""Models for noise sensitivity analysis, and a row distance learned from labelled examples."""

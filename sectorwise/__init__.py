"""Prepare a register of organizations and predict each one's business, group and industry from its name."""

__version__ = "0.1.0"

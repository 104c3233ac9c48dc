"""Test suite for credit_signals."""

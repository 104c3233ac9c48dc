"""Tests for the corpus operators. All texts, hosts and vectors they generate are synthetic."""

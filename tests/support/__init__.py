"""Shared test helpers: assertions, brute-force reference implementations and test data builders."""

"""Test suite for claimsift."""

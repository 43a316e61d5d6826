"""Tests for the leadledger library."""

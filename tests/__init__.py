"""Tests for the tillwatch package."""

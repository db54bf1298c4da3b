"""Tests for filmloom.sinks."""

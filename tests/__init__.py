"""Tests for the filmloom package."""

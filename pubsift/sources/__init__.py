"""Readers of landed inputs and writers of exports."""

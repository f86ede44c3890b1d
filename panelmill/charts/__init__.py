"""Data tables for the study's charts. Rendering is left to downstream tools."""

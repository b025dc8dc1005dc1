"""Readers and parsers: tables, text folders, progress logs and metric lines."""

"""Readers and writers: warehouse tables, the landing zone and the lake."""

"""Readers for corpus input files. Invalid records are quarantined instead of failing the job."""

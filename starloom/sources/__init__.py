"""Readers: Parquet tables, JSON trees and documents, CSV with header, gzip-delimited text."""

"""Readers and writers: landing CSV, Parquet trees and table sinks."""

"""Inputs and stores: service tables, count files, SequenceFiles, the message topic, snapshots."""

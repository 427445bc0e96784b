"""Profiles, validations, audits and reconciliations of the feeds and the warehouse."""

"""The keyed user table: commands, bulk operations, change events, replicas and history."""

"""Pure DataFrame transformations with no dependency on storage paths or the current time."""

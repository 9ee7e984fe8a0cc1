"""Business logic for publications, expressed as DataFrame transformations."""

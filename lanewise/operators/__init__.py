"""The lab's business rules, implemented as DataFrame transformations."""

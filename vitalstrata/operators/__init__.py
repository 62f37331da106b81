"""Domain-independent DataFrame operators. All of them tolerate a heavily skewed key."""

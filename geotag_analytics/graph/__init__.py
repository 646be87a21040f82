"""Tag co-occurrence graph: construction, centralities and communities."""

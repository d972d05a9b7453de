"""Advanced analytics: multi-touch attribution, market baskets, ordered funnels, graphs and approximate aggregates."""

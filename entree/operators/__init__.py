"""DataFrame operators: preparation, split statistics, trees, stored models and evaluation."""

"""Market analytics that combine sales, rentals, the rent index and exchange rates."""

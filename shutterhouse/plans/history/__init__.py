"""History tables outside the warehouse: file states, album membership, key maps and change logs."""

"""Jobs that train, compare, tune and explain the virtual sensors."""

"""Pipeline transformations from feed frames to notifications, and the order-aware primitives they are built on."""

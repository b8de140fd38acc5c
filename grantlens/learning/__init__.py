"""Machine learning models trained on grants, access and memberships to help prioritise reviews."""

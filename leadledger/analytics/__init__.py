"""Marketing analytics: trends, wasted spend, funnels, conversion paths and reach."""

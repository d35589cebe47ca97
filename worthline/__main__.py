from worthline.cli import main

main()
